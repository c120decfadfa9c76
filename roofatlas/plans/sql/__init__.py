"""DuckDB reference queries over the input tables, used to cross-check some jobs' results with a second engine."""

from importlib.resources import files
from string import Template


def load_statement(name: str) -> str:
    """Load ``{name}.sql``, recursively replacing each ``$placeholder`` with the statement of that name."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            placeholder: load_statement(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
