"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` folder. They specify the expected results without
regard to scale, and the tests compare the Spark jobs against them. A ``${name}`` placeholder
expands to the named definition as a subquery.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def get_sql_definition(name: str) -> str:
    """Return the SQL statement for ``name``, with placeholders expanded recursively."""
    (path,) = _PACKAGE.glob(f"**/sql/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{get_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
