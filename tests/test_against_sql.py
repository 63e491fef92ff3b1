"""Every report that has a DuckDB statement of its result is compared with it, row for row, on
the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from functools import lru_cache

import pytest

from pitflow import jobs
from pitflow.plans.sql_statements import INPUT_SQL, LAYER_SQL

from helpers import assert_same_rows, duck_for

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """A DuckDB connection to the input tables and the layers that the library made of them."""

    @lru_cache
    def connect(dataset):
        con = duck_for(f"{data_root}/{dataset}")
        layers, bronze, silver = jobs.full_refresh_layers(spark, f"{data_root}/{dataset}")
        made = {"bronze": bronze, "silver": silver, "truck_mart": jobs.build_truck_mart(spark, silver, layers),
                "material_mart": jobs.build_material_mart(spark, silver, layers)}
        for name, frame in made.items():
            path = f"{layers.root}/{name}-for-duckdb"
            frame.write.parquet(path)
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path.removeprefix('file:')}/*.parquet'")
        return con

    return connect


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(INPUT_SQL | LAYER_SQL))
def test_query_matches_sql(spark, data_root, tables, dataset, name):
    df = getattr(jobs, name)(spark, f"{data_root}/{dataset}")
    rel = tables(dataset).sql((INPUT_SQL | LAYER_SQL)[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(df.collect(), rel.fetchall(), name)
