"""Tests for role-based access control on nested reads and inserts."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from martwright.operators.access import (
    AccessDenied,
    Caller,
    Grant,
    RowOwnershipFilter,
    Policy,
)
from martwright.operators.nested_reads import Read, Reader, Relationship
from martwright.operators.ranking import ascending, descending
from martwright.operators.relations import Link
from martwright.plans.consumers.policy import POLICY, load_serving_tables
from martwright.plans.consumers.requests import serve_aggregate_requests, sign_up_users
from martwright.plans.consumers.slices import (
    role_scoped_nested_query,
    users_public_or_own,
)
from martwright.sources.store import TableStore
from martwright.sources.tables import SCHEMAS
from tests.building import make_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, rows

SHOP_POLICY = Policy(
    [
        Grant(
            "clerk",
            "shops",
            ["select"],
            ["id", "town"],
            RowOwnershipFilter("town", "town"),
        ),
        Grant(
            "clerk",
            "sales",
            ["select", "aggregate"],
            ["shop", "price"],
            RowOwnershipFilter("clerk", "id"),
        ),
        Grant("visitor", "shops", ["select"]),
    ]
)
SHOP_RELATIONSHIPS = [
    Relationship("shops", "sales", Link("sales", {"id": "shop"}), many=True),
    Relationship("sales", "shops", Link("seller", {"shop": "id"}), many=False),
]
CLERK = Caller("clerk", {"town": "north", "id": "7"})


@pytest.fixture
def answer(frame):
    """Return a function that queries shops and sales. The clerk's shop 3 sale is in another town."""
    tables = {
        "shops": frame(
            "id int, town string, rent int",
            [(1, "north", 5), (2, "north", 6), (3, "south", 7)],
        ),
        "sales": frame(
            "shop int, clerk int, price int",
            [(1, 7, 10), (1, 7, 30), (1, 7, 20), (3, 7, 40)]
            + [(1, 8, 900), (2, 8, 800), (1, None, 1)],
        ),
    }

    def execute_read(read, caller=CLERK):
        return rows(Reader(tables, SHOP_RELATIONSHIPS, SHOP_POLICY, caller).read(read))

    return execute_read


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


def test_row_filters_apply_before_nested_limits_and_aggregates(answer):
    top_sales = Read("sales", ["price"], order=[descending("price")], limit=2)
    totals = Read(
        "sales", measures={"count": count("*"), "sum": F.sum("price")}, alias="totals"
    )
    read = Read("shops", ["id"], nested=[top_sales, totals], order=[descending("id")])
    assert answer(read) == [(2, [], (0, None)), (1, [(30,), (20,)], (3, 60))]


def test_unauthorized_parent_is_null_at_any_depth(answer):
    cheapest_sale = Read("sales", ["price"], order=[ascending("price")], limit=1)
    seller = Read("seller", ["town"], nested=[cheapest_sale])
    read = Read(
        "sales", ["price"], nested=[seller], order=[descending("price")], limit=2
    )
    assert answer(read) == [(40, None), (30, ("north", [(10,)]))]


def test_relationship_filters_match_only_authorized_rows(answer):
    def get_shops_with_sales_above(price):
        return answer(
            Read("shops", ["id"], having=[Read("sales", where=col("price") > price)])
        )

    assert get_shops_with_sales_above(0) == [(1,)]
    assert get_shops_with_sales_above(100) == []


def test_orders_by_nested_field_with_pagination(answer):
    order = [descending("seller.town"), ascending("price")]
    seller = Read("seller", ["town"])
    read = Read("sales", ["price"], nested=[seller], order=order, limit=2, offset=1)
    assert answer(read) == [(10, ("north",)), (20, ("north",))]


@pytest.mark.parametrize(("limit", "prices"), [(None, [30, 20, 10]), (2, [30, 20])])
def test_ordered_read_includes_position_column(answer, limit, prices):
    order = [descending("price")]
    read = Read(
        "sales", ["price"], order=order, limit=limit, offset=1, position="place"
    )
    assert sorted(answer(read)) == list(enumerate(prices, start=1))


def test_top_level_aggregate_applies_after_filter_and_limit(answer):
    sum_measure = {"sum": F.sum("price")}
    assert answer(Read("sales", measures=sum_measure)) == [(100,)]
    order = [descending("price")]
    read = Read(
        "sales", where=col("price") < 40, order=order, limit=2, measures=sum_measure
    )
    assert answer(read) == [(50,)]


def test_access_is_denied_by_default(answer):
    count_measure = {"count": count("*")}
    cases = [
        (Caller(None), Read("shops", ["id"]), "anonymous"),
        (Caller("Clerk"), Read("shops", ["id"]), "no_table"),
        (
            Caller("visitor"),
            Read("shops", nested=[Read("sales", ["price"])]),
            "no_table",
        ),
        (Caller("visitor"), Read("shops", ["id"], having=[Read("sales")]), "no_table"),
        (Caller("clerk", {"town": None}), Read("shops", ["id"]), "no_claim"),
        (CLERK, Read("shops", measures=count_measure), "no_operation"),
        (CLERK, Read("shops", ["rent"]), "no_column"),
        (CLERK, Read("shops", ["id"], where=col("rent") > 5), "no_column"),
        (CLERK, Read("shops", ["id"], order=[ascending("rent")]), "no_column"),
        (CLERK, Read("sales", measures={"last": F.max("clerk")}), "no_column"),
        (CLERK, Read("shops", nested=[Read("sales", ["clerk"])]), "no_column"),
        (CLERK, Read("shops", nested=[Read("owner", ["id"])]), "no_column"),
    ]
    for caller, read, verdict in cases:
        with pytest.raises(AccessDenied) as exc_info:
            answer(read, caller)
        assert exc_info.value.verdict == verdict, read


def test_claims_are_matched_literally(answer):
    for town in ("%", "north' OR '1' = '1", "North"):
        assert answer(Read("shops", ["id"]), Caller("clerk", {"town": town})) == []


def test_policy_rejects_duplicate_grants():
    with pytest.raises(ValueError, match="granted twice"):
        Policy(
            [Grant("a", "t", ["select"]), Grant("a", "t", ["select", "insert"], ["id"])]
        )


def test_policy_excludes_staging_tables_and_requires_claims(spark, awkward_folder):
    tables = {
        **load_serving_tables(spark, awkward_folder),
        "stage_taxi_zones": spark.range(1),
    }
    assert "stage_taxi_zones" not in POLICY.slices(tables, Caller("admin"))
    assert POLICY.slices(tables, Caller(None)) == {}
    with pytest.raises(AccessDenied, match="needs the claim borough"):
        POLICY.slices(tables, Caller("kiosk"))
    with pytest.raises(AccessDenied, match="needs the claim user_id"):
        users_public_or_own(spark, awkward_folder, Caller("underage_user"))


def test_shared_aggregates_reject_grants_with_row_filters(frame):
    with pytest.raises(ValueError, match="cannot be shared"):
        serve_aggregate_requests(frame(SCHEMAS["api_requests"], []), {}, SHOP_POLICY)


def test_restricted_insert_uses_id_from_claim(frame):
    underage_user = Caller("underage_user", {"user_id": 5})
    input_df = frame("id int, dob date", [(9, None)])
    assert rows(POLICY.insertable(input_df, "users", underage_user)) == [(5, None)]
    assert rows(POLICY.insertable(input_df, "users", Caller("admin"))) == [(9, None)]
    with pytest.raises(AccessDenied, match="column is_public not found"):
        POLICY.insertable(
            input_df.withColumn("is_public", lit(True)), "users", underage_user
        )
    with pytest.raises(AccessDenied, match="needs the claim"):
        POLICY.insertable(input_df, "users", Caller("underage_user"))


def test_sign_up_inserts_only_callers_own_row(frame, folder):
    existing_user = (1, "Known", None, True, "member")
    store = TableStore(folder)
    store.replace(
        {"users": frame(SCHEMAS["app_users"], [existing_user, existing_user])}
    )
    claims_and_fields = [
        (2, ["name"]),
        (2, ["dob"]),
        (2, None),
        (1, None),
        (None, None),
    ]
    requests = [
        {"role": "underage_user", "op": "insert", "target_table": "users", "new_id": 99}
        | {"request_id": n, "user_id_claim": claim, "field_names": fields}
        | {"new_dob": date(2012, 1, n)}
        for n, (claim, fields) in enumerate(claims_and_fields, start=1)
    ]
    requests_df = frame(SCHEMAS["api_requests"], requests * 2)
    outcomes_df = sign_up_users(
        requests_df, store, "users", POLICY, "underage_user"
    ).orderBy("request_id")
    expected = ["no_column", "inserted", "exists", "exists", "no_claim"]
    assert [row[1] for row in rows(outcomes_df)] == expected
    inserted_user = (2, None, date(2012, 1, 2), None, None)
    assert_same_rows(
        store.current()["users"], [existing_user, existing_user, inserted_user]
    )
