"""Every file of a source table must have the required columns."""

from __future__ import annotations

import pytest

from anchorline.jobs import features
from anchorline.sources import SchemaMismatch, read_table


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_a_column_missing_from_one_file_stops_the_run(spark, tmp_path, order):
    users = spark.sql("select 1L as user_id, timestamp_ntz'2024-02-01 10:00:00' as registered_at union all select 2L, null")
    users.write.parquet(f"{tmp_path}/users.parquet")
    assert read_table(spark, str(tmp_path), "users").count() == 2
    for name, column in zip(order, (["user_id"], users.columns), strict=True):
        users.select(*column).coalesce(1).write.parquet(f"{tmp_path}/more/{name}")
        (next((tmp_path / "more" / name).glob("*.parquet"))).rename(tmp_path / "users.parquet" / f"{name}.parquet")
    with pytest.raises(SchemaMismatch, match="users: missing column registered_at"):
        read_table(spark, str(tmp_path), "users")


def test_a_job_opens_only_its_own_tables(spark, tmp_path):
    spark.sql("select 'PERSONAS_1' as user_key, timestamp_ntz'2025-10-02 10:00:00' as ts, 'PUNTOS' as product, "
              "timestamp_ntz'2025-10-02 11:00:00' as loaded_at").write.parquet(f"{tmp_path}/app_activity.parquet")
    assert [r.user_id for r in features.realized_labels(spark, str(tmp_path)).collect()] == [1]
