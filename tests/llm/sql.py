"""Run DuckDB SQL against the documents table in a data directory."""

import duckdb
import pyarrow as pa


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).to_arrow_table()
