"""Tests for replaying quarantined messages. The malformed messages and their repairs are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from newsflow import schemas
from newsflow.jobs.repairs import repair_outcomes, replay_quarantine
from newsflow.plans.data_folder import DataFolder
from tests.comparison import collect_column, collect_rows
from tests.samples import article, make_df, make_message, make_repair, write_data_folder


def test_replay_is_idempotent_and_preserves_newer_versions(spark, tmp_path):
    messages = [
        make_message(0, article("a", "older")),
        *(make_message(n, b"{cut", n) for n in range(1, 5)),
        make_message(5, article("b"), 5),
    ]
    zone = DataFolder(
        spark, write_data_folder(tmp_path, topic_messages=messages)
    ).landed()
    repair_rows = [
        *(
            make_repair(9, 1, b"[]"),
            make_repair(8, 1, article("a", "second"), 1),
            make_repair(7, 1, article("a", "first"), 1),
        ),
        *(
            make_repair(6, 2, article("b", "outdated")),
            make_repair(5, 3, article(None)),
        ),
        *(
            make_repair(4, 5, article("for an accepted message")),
            make_repair(3, 99, article("for an unknown message")),
        ),
    ]
    repairs = make_df(spark, repair_rows, schemas.MESSAGE_REPAIR)

    with pytest.raises(PySparkException):
        replay_quarantine(
            zone,
            repairs.repartition(2).withColumn(
                "repair_id", expr("1 div (repair_id - 7)")
            ),
        )
    assert not any(collect_column(zone.quarantine(spark), "resolved"))

    replay_quarantine(zone, repairs)
    backdated_repairs = make_df(
        spark, [make_repair(2, 1, article("c"), -1)], schemas.MESSAGE_REPAIR
    )
    replay_quarantine(zone, repairs.union(backdated_repairs))
    outcomes = collect_rows(repair_outcomes(zone, repairs), "msg_offset")
    assert [(row["offers"], row["outcome"], row["repair_id"]) for row in outcomes] == [
        (3, "current", 7),
        (1, "superseded", 6),
        (1, "still_rejected", None),
        (0, "no_offer", None),
    ]
    assert collect_column(zone.log(spark), "msg_offset", "msg_offset") == [0, 1, 2, 5]
    assert collect_column(zone.corpus(spark), "title", "uuid") == [
        "first",
        "Good markets",
    ]
    quarantined = collect_rows(zone.quarantine(spark), "msg_offset")
    assert [(row["msg_value"], row["resolved"]) for row in quarantined] == [
        (b"{cut", True)
    ] * 2 + [(b"{cut", False)] * 2
