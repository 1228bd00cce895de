"""Tests for the learned models, evaluated on held-out rows."""

import random

import numpy as np
import pytest

from stayweave.functions.keys import name_key
from stayweave.plans.learning import listings, queries
from stayweave.plans.learning.rewrites import mine_rewrite_rules
from stayweave.plans.matching.names import LINK_KEY
from stayweave.plans.matching.queries import match_listings_to_masters
from tests import tables
from tests.support import query, collect_sorted_rows

LISTING_FEATURES_SQL = """
    SELECT * FROM ${located_listings}
    JOIN (SELECT domain_id, domain_hotel_id, min(crawled_at) >= '2024-03-18' AS is_new
          FROM listings GROUP BY ALL) USING (domain_id, domain_hotel_id)
    LEFT JOIN (SELECT domain_id, domain_hotel_id, median(price) AS usual_price
               FROM ${daily_listing_prices} GROUP BY ALL) USING (domain_id, domain_hotel_id)
"""


def test_mined_rules_replace_whole_words_only(spark):
    rules = {"so": "", "ks": "hotel", "ks mini": "mini hotel"}
    names_df = spark.sql(
        "VALUES ('KS Resort so 5'), ('So Sen ks mini'), (NULL) AS names(name)"
    )
    keys = collect_sorted_rows(names_df, name_key("name", word_rules=rules))
    assert keys == [(None,), ("hotel resort 5",), ("sen mini hotel",)]


def test_mined_rules_are_unique_per_phrase_and_do_not_reverse_built_in_rules(
    make_sources,
):
    prefix_pairs = [
        ("Hotel", "KS"),
        ("", "Moi"),
        ("Villa", "Hotel"),
        ("Nhà Đan", "Lodge"),
    ]
    indexed_pairs = list(enumerate(prefix_pairs * 3))
    sources = make_sources(
        masters=[
            tables.master(str(n), f"{master_prefix} Hoa Sen")
            for n, (master_prefix, _) in indexed_pairs
        ],
        listings=[
            tables.listing("1", (1, n), f"{listing_prefix} Hoa Sen")
            for n, (_, listing_prefix) in indexed_pairs
        ],
        match_labels=[
            tables.make_label(n, str(n), (1, n), True) for n, _ in indexed_pairs
        ],
    )
    expected = [("noise", "moi", "", 3, 1.0), ("synonym", "ks", "hotel", 3, 1.0)]
    assert collect_sorted_rows(mine_rewrite_rules(sources)) == expected
