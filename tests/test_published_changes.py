"""Tests for retracting files from a published star schema and diffing two published versions."""

from starloom.jobs.comparison import diff_stars
from tests.support.compare import collect_sorted_rows
from tests.support.rows import make_fact_row, create_df, build_star_schema


def create_file_ids_df(spark, *file_ids):
    return create_df(
        spark, {"file_id": "bigint"}, ({"file_id": file_id} for file_id in file_ids)
    )


def test_diff_matches_members_by_content_and_ignores_surrogate_id_changes(spark):
    def build_store_star(store_names, amounts):
        stores = [
            {"store_id": n, "name": name} for n, name in enumerate(store_names, start=1)
        ]
        fact_rows = [
            make_fact_row(n, store_id=n, sale_total_price=amount)
            for n, amount in amounts.items()
        ]
        return build_star_schema(spark, dim_store=stores, fact_sales=fact_rows)

    old_star = build_store_star(["moved", "repriced", "idle"], {1: 5, 2: None})
    new_star = build_store_star(["opened", "repriced", "moved"], {3: 5, 2: 0})
    assert collect_sorted_rows(diff_stars(old_star, new_star).drop("item_key")) == [
        ("store", "added", None, 1, None, 0, None, None, None, None),
        ("store", "changed", 2, 2, 1, 1, 1, 1, None, 0),
        ("store", "removed", 3, None, 0, None, None, None, None, None),
    ]
