"""Test overlapping job groups against a reference connected components implementation."""

from collections import defaultdict

import pytest

from reviewmill.operators.overlap import overlapping_job_groups
from reviewmill.sources.tables import read_table
from tests.builders import make_df, collect_sorted_rows


def reference_connected_components(edges):
    products_by_job = defaultdict(set)
    for job, product in edges:
        if job is not None:
            products_by_job[job.strip(" ")] |= {product} - {None}
    rows, unvisited = [], set(products_by_job)
    while unvisited:
        component, component_products, frontier = set(), set(), {min(unvisited)}
        while frontier:
            component |= frontier
            unvisited -= frontier
            component_products.update(*[products_by_job[job] for job in frontier])
            frontier = {
                job for job in unvisited if products_by_job[job] & component_products
            }
        rows += [
            (job, min(component), len(component), len(component_products))
            for job in component
        ]
    return sorted(rows)


@pytest.mark.parametrize("rows_per_part", [100, 100_000])
def test_job_groups_match_reference_across_graph_shapes(
    spark, small_dir, rows_per_part
):
    chain = [
        (f"link{i * 7 % 300}", f"joint{i + step}")
        for i in range(300)
        for step in (0, 1)
    ]
    star = [(f"fan{i}", "bestseller") for i in range(200)]
    corner_cases = [
        ("alone", None),
        ("", None),
        (None, "joint1"),
        (" fan1 ", ""),
        ("😀", ""),
    ]
    dataset_edges = collect_sorted_rows(
        read_table(spark, small_dir, "reviews"), "job_id", "product_id"
    )
    edges = chain + star + star + corner_cases + dataset_edges
    reviews_df = make_df(spark, "job_id string, product_id string", edges)
    assert collect_sorted_rows(
        overlapping_job_groups(reviews_df, rows_per_part)
    ) == reference_connected_components(edges)
