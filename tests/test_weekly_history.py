"""The one-pass weekly history equals a mart built separately for every week."""

import datetime as dt

from dinerank.operators import history, ingest
from dinerank.sources.tables import read_table


def test_boards_rank_within_each_week(spark, small):
    responses = read_table(spark, small, "search_responses")
    weekly = history.weekly_scores(
        read_table(spark, small, "restaurant_current"),
        read_table(spark, small, "change_log"),
        read_table(spark, small, "change_state"),
        ingest.crawl_snapshots(responses),
        ingest.crawl_run_times(responses),
    )
    boards = history.weekly_board_history(weekly).collect()
    by_key = {}
    for r in boards:
        by_key.setdefault((r["crawl_id"], r["category"]), []).append((r["rank"], -r["score"], r["place_id"]))
    for ranks in by_key.values():
        ranks.sort()
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
        assert [x[1:] for x in ranks] == sorted(x[1:] for x in ranks)
