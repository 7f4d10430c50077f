"""The monitoring job's table of scored posts."""

from textpulse.plans import monitoring_jobs


def test_fetched_posts_are_shuffled_once_for_scores_and_places(spark, sf001, capsys):
    posts = monitoring_jobs.scored_posts(spark, sf001)
    rows = posts.collect()
    assert rows and any(r["locations"] for r in rows)
    capsys.readouterr()
    posts.explain()
    assert "ReusedExchange" in capsys.readouterr().out.split("Initial Plan")[0]
