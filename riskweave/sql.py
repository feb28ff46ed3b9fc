"""Reference DuckDB SQL for the named queries, used to verify their results independently.

Each statement favors simplicity over scalability and reads from views named after the tables.
"""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return the full SQL statement for each query that has one, keyed by query name."""
    decoding_sql = (
        files("riskweave.operators") / "sql" / "decoded_messages.sql"
    ).read_text("utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{decoding_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for package in ("riskweave.plans", "riskweave.streaming")
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }
