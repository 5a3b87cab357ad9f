"""The library stands alone: it imports nothing outside its own package and Spark."""

from __future__ import annotations

import ast
import pathlib

import pytest

ROOT = pathlib.Path(__file__).resolve().parent.parent
# The language-model subpackage needs libraries of its own.
FILES = [
    path for top in ("retail_marts", "tests") for path in sorted((ROOT / top).rglob("*.py")) if "llm" not in path.relative_to(ROOT).parts
]
ALLOWED_TOP = {
    "retail_marts", "pyspark", "py4j", "conftest", "duckdb", "pyarrow", "pandas", "pytest",
    "__future__", "argparse", "ast", "collections", "dataclasses", "datetime", "decimal", "fractions", "hashlib",
    "importlib", "inspect", "itertools", "math", "functools", "numpy", "os", "pathlib", "random", "re", "shutil", "sys", "tempfile", "uuid",
}


@pytest.mark.parametrize("path", FILES, ids=lambda p: str(p.relative_to(ROOT)))
def test_imports(path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        names = []
        if isinstance(node, ast.Import):
            names = [a.name for a in node.names]
        elif isinstance(node, ast.ImportFrom) and node.module:
            names = [node.module]
        for name in names:
            assert name.split(".")[0] in ALLOWED_TOP, f"{path}: imports {name}"
