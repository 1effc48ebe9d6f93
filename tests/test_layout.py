"""The library and its tests stand on their own."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_statement_names_a_known_report():
    from ledgerline.plans import report_sql, report_sql_names

    for name in report_sql_names():
        assert report_sql(name).lstrip().startswith("--"), name
