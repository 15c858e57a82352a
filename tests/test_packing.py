"""Tests that ID packing is lossless for both hex and non-hex strings."""

from learnlake.operators.frames import create_literal_df
from learnlake.operators.packing import pack_ids, unpack_ids
from tests.support.frames import collect_sorted_tuples


def test_packed_ids_round_trip_without_collisions(spark):
    ids = [
        None,
        "",
        "0",
        "00",
        "a",
        "0a",
        "61",
        "6A",
        "6a",
        "j",
        "6a ",
        "\x00",
        "\x01a",
        "évt",
        "9f" * 32,
    ]
    df = create_literal_df(spark, ([value] for value in ids), "id string")
    packed_df = pack_ids(df, "id")
    assert packed_df.distinct().count() == len(ids)
    assert collect_sorted_tuples(unpack_ids(packed_df, "id")) == collect_sorted_tuples(
        df
    )
