"""CRM contacts from a change stream, on made-up changes."""

import datetime as dt

from ledgerframe.streaming import contact_changes as cc


def _change(key, kind, day, deleted=False, created=1):
    at = [d and dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in (created, day)]
    return (key, "K1", dt.date(2026, 1, 1), kind, "phone", None, *at, deleted)


def test_latest_change_wins_in_any_order_and_after_a_restart(spark, work_dir):
    def deliver(*changes):
        spark.createDataFrame(changes, cc.CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work_dir}/in")
        cc.start_contact_changes(spark, f"{work_dir}/in", f"{work_dir}/t", f"{work_dir}/cp").awaitTermination()
        return {(r.interaction_id, r.interaction_type) for r in cc.current_contacts(spark, f"{work_dir}/t").collect()}

    assert cc.current_contacts(spark, f"{work_dir}/t").count() == 0
    late = _change(1, "new", 4)
    assert deliver(late, late, _change(2, None, 9, deleted=True), _change(3, None, 1), _change(4, "x", None, created=None)) == {
        (1, "new"), (3, None), (4, "x")}
    # Older changes arrive later: neither replaces a newer one nor brings a deleted contact back.
    assert deliver(_change(1, "old", 1), _change(2, "old", 1)) == {(1, "new"), (3, None), (4, "x")}
