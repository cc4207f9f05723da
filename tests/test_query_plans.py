"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from shelfline import open_dataset
from shelfline.plans.report_suite import STANDARD_REPORTS
from shelfline.sources import dataset as dataset_module
from shelfline.sources import facts


def test_heavily_duplicated_line_is_deduplicated_before_shuffle(
    spark, dataset, monkeypatch, capsys
):
    monkeypatch.setattr(dataset_module, "MIN_FLOOD_ROWS", 100)
    lines_df = facts.get_sale_lines(
        open_dataset(spark, dataset(sale=[{}], sale_item=[{}] * 1000))
    )
    lines_df.explain()
    assert "REPARTITION" not in capsys.readouterr().out and lines_df.count() == 1
