"""What the queries must return, stated in plain DuckDB SQL with no regard for scale. Tests compare the two.

Each file is one SELECT over the data folder's tables and over other files here, which it names like tables.
`$space` stands for the white space characters, `$weight(age)` for a recency weight and `$level(score)` for a level.
"""

import re
from importlib.resources import files

from riskloom.functions.text import WHITE_SPACE

_MACROS = {
    r"\$space": f"concat({', '.join(f'chr({ord(character)})' for character in WHITE_SPACE)})",
    r"\$weight\((\w+)\)": r"CASE WHEN \1 <= 7 THEN 1.0 WHEN \1 <= 30 THEN 0.8 ELSE 0.6 END",
    r"\$level\((\w+)\)": r"CASE WHEN \1 < 40 THEN 'LOW' WHEN \1 < 70 THEN 'MEDIUM' WHEN \1 >= 70 THEN 'HIGH' END",
}


def load_sql_definitions() -> dict[str, str]:
    """The text of every SQL file, by its name."""
    found = (file for file in files(__name__).iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in found
    }


def build_standalone_query(select: str) -> str:
    """A SELECT that runs on its own: the files it uses become common table expressions."""
    known, needed = load_sql_definitions(), {}

    def include(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in known and name not in needed:
                include(known[name])
                needed[name] = known[name]

    include(select)
    tables = ",\n".join(
        f"{name} AS (\n{text})" for name, text in {**needed, "result": select}.items()
    )
    for shorthand, expansion in _MACROS.items():
        tables = re.sub(shorthand, expansion, tables)
    return f"WITH {tables}\nSELECT * FROM result"


def get_statement(name: str) -> str:
    """The standalone statement of one file."""
    return build_standalone_query(load_sql_definitions()[name])
