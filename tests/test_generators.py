import re
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import numpy as np
import pytest

from tests.support import query, rows_of
from tillhouse.plans.loading import synthetic
from tillhouse.plans.quality.checks import check_foreign_key, check_rules
from tillhouse.plans.quality.profiles import volume_check
from tillhouse.sources import generators
from tillhouse.sources.warehouse import Warehouse


def assert_uniform(values, outcomes):
    counts = Counter(values)
    expected = len(values) / len(outcomes)
    assert set(counts) == set(outcomes)
    assert max(abs(count - expected) for count in counts.values()) < 5 * expected**0.5


def test_star_facts_are_uniform_independent_and_correctly_priced(spark, medium_dir):
    facts = rows_of(synthetic.gen_star(spark, medium_dir))
    ids, days, products, stores, quantities, prices, discounts, _ = zip(*facts)
    assert ids == tuple(
        range(1, len(query(medium_dir, "SELECT 1 FROM fact_sales")) + 1)
    )
    for keys in (days, products, stores):
        assert_uniform(keys, range(1, 26))
    assert_uniform(quantities, range(1, 13))
    assert (min(discounts), max(discounts)) == (0, 25)
    assert D("0.50") <= min(prices) < 1 and 249 < max(prices) <= 250
    correlations = np.corrcoef(np.array(facts, float)[:, :-1].T)
    assert np.abs(correlations - np.eye(7)).max() < 0.025
    for *_, quantity, price, discount, amount in facts:
        exact_amount = quantity * price * (1 - discount / 100)
        assert amount == exact_amount.quantize(D("0.01"), ROUND_HALF_UP)
    assert rows_of(generators.fact_sales(spark, len(facts))) == facts


def test_snowflake_sales_follow_generation_rules(spark, medium_dir):
    sales = synthetic.gen_snowflake(spark, medium_dir).collect()
    assert sorted(sale.sale_id for sale in sales) == list(range(1, 20_001))
    assert_uniform([sale.store_id for sale in sales], range(1, 26))
    assert_uniform([sale.product_id for sale in sales], range(1, 201))
    assert_uniform([sale.qty for sale in sales], range(1, 20))
    for sale in sales:
        assert sale.sale_date == date(2019, 1, 1) + timedelta(sale.sale_id % 240)
        assert sale.region_id == (sale.store_id + 4) // 5
        assert sale.r_name == f"Reģions_{sale.region_id}"
        assert sale.s_name == f"Veikals_{sale.store_id}"
        assert sale.p_name == f"Produkts_{sale.product_id}"
        assert D("0.50") <= sale.unit_price <= 500


def test_products_have_cyclic_attributes_and_random_names(spark, medium_dir):
    products = rows_of(synthetic.gen_product_dim(spark, medium_dir))
    assert len(products) == 600
    for product_id, name, *attributes in products:
        assert re.fullmatch(f"Product_{product_id}_[A-Z0-9]{{6}}", name)
        category = "CAT" + "ABCDE"[(product_id - 1) % 5]
        assert attributes[:3] == [
            category,
            f"SUB{product_id % 4}",
            f"Brand_{product_id % 7}",
        ]
        assert attributes[3] == f"SKU{product_id:06d}"
    suffix_chars = "".join(name[-6:] for _, name, *_ in products)
    assert_uniform(suffix_chars, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


@pytest.mark.parametrize(
    "generate",
    [
        generators.fact_sales,
        generators.sales,
        generators.product_dim,
        generators.priced_products,
    ],
)
def test_rows_depend_on_seed_but_not_on_partition_count(spark, monkeypatch, generate):
    baseline = rows_of(generate(spark, 500, seed=1))
    monkeypatch.setattr(generators, "_task_count", lambda *_: 7)
    assert rows_of(generate(spark, 500, seed=1)) == baseline
    assert len(set(rows_of(generate(spark, 500, seed=2))) & set(baseline)) < 5


def test_default_sizes_pass_volume_and_quality_checks(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    synthetic.generate_star(warehouse, facts=10)
    synthetic.generate_star(warehouse)
    synthetic.generate_snowflake(warehouse)

    volumes = volume_check(spark, out_dir).select("row_count", "status")
    assert rows_of(volumes) == [(25, "met")] * 3 + [(120_000, "met")]
    assert check_foreign_key(spark, out_dir).isEmpty()
    assert {row.violation_count for row in check_rules(spark, out_dir).collect()} == {0}
    march_april_sql = "SELECT count(*) FROM snow_sale WHERE month(sale_date) IN (3, 4)"
    assert rows_of(query(out_dir, march_april_sql)) == [(30_500,)]
