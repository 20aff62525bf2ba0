"""Tests for reconciling a register snapshot with the product registry."""

import pytest
from pyspark.sql.functions import lit

from fundflow.operators.dedup import symmetric_difference
from fundflow.register.products import find_funds_without_product, join_products
from fundflow.register.snapshots import is_active, is_administered_by
from fundflow.sources.downloads import DownloadFolder
from tests import samples


@pytest.fixture
def snapshot(spark, tmp_path):
    return DownloadFolder(
        spark, samples.write_files(tmp_path / "downloads", samples.DOWNLOADS)
    ).read_newest_register()


@pytest.fixture
def funds(snapshot):
    return snapshot.filter(is_active() & is_administered_by("ADMIN A"))


def names(df):
    return sorted(row.denom_social.removeprefix("FUNDO ") for row in df.collect())


def test_join_fans_out_on_duplicate_keys_and_matches_null_keys(spark, funds):
    assert names(join_products(funds, samples.products(spark))) == [
        "SEM ID",
        "UM",
        "UM",
    ]


def test_join_adds_suffixes_to_overlapping_columns(spark, funds):
    joined = join_products(
        funds, samples.products(spark).withColumn("sit", lit("on sale"))
    )
    assert {"sit_x", "sit_y"} <= set(joined.columns) and "sit" not in joined.columns


def test_funds_without_product_equal_left_join_minus_inner_join(spark, funds):
    products = samples.products(spark)
    joins = (
        join_products(funds, products, keep_unmatched=keep_unmatched)
        for keep_unmatched in (True, False)
    )
    assert names(symmetric_difference(*joins, ignoring=["seq"])) == ["AÇÕES"]
    assert names(find_funds_without_product(funds, products)) == ["AÇÕES"]
    assert names(find_funds_without_product(funds, products, drop_repeated=False)) == [
        "AÇÕES",
        "CINCO",
        "CINCO",
    ]


def test_missing_register_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no register"):
        DownloadFolder(spark, str(tmp_path)).read_newest_register()
