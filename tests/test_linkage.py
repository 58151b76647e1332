import random

from tests.support.compare import assert_rows
from tests.support.tables import portfolio
from wealthloom.operators.linkage import LINKING_IDS, linked_groups


def test_long_chain_and_large_hub_each_form_one_connected_component(warehouse_of):
    chain_ids = random.Random(1).sample(
        [f"P{number:03d}" for number in range(200)], 200
    )
    hub_ids = [f"P9{number:03d}" for number in range(500)]
    rows = [portfolio(node_id, account_id="pooled") for node_id in hub_ids]
    for edge_index, edge in enumerate(zip(chain_ids, chain_ids[1:])):
        shared_id = {LINKING_IDS[edge_index % len(LINKING_IDS)]: f"link {edge_index}"}
        rows += [portfolio(node_id, **shared_id) for node_id in edge]

    assert_rows(
        linked_groups(warehouse_of(portfolios=rows)["portfolios"]),
        [(node_id, "P000", 200) for node_id in chain_ids]
        + [(node_id, "P9000", 500) for node_id in hub_ids],
    )


def test_nulls_and_cross_column_matches_do_not_link_portfolios(warehouse_of):
    rows = [
        portfolio("P1", external_id="7", account_id=None),
        portfolio("P2", bank_account="7", account_id=None),
    ]
    groups_df = linked_groups(warehouse_of(portfolios=rows)["portfolios"])
    assert_rows(groups_df, [("P1", "P1", 1), ("P2", "P2", 1)])
