"""Assertions that compare query results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd

from larder.queries import sql


def assert_matches_statement(actual, query_name, folder):
    assert_matches_sql(actual, sql.build_statement(query_name), folder)


def assert_matches_sql(actual, statement, folder):
    """Assert that an Arrow table's schema and rows match DuckDB's result over the Parquet files in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = conn.sql(statement).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    pd.testing.assert_frame_equal(
        _sort_rows(actual.to_pandas()), _sort_rows(expected.to_pandas()), rtol=1e-9
    )


def _sort_rows(pdf):
    columns_floats_last = sorted(
        pdf.columns, key=lambda name: pdf[name].dtype.kind == "f"
    )
    return pdf.loc[pdf.round(6).sort_values(columns_floats_last).index].reset_index(
        drop=True
    )
