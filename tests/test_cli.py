"""The command line lists every job of (spark, source_dir)."""

from tidemark.__main__ import job_catalog


def test_catalog_lists_documented_jobs():
    catalog = job_catalog()
    for name in ("sync_user_sessions", "user_activity", "replicate_all", "topic_to_text", "gender_distribution"):
        assert name in catalog
    assert "read_source" not in catalog and "load_targets_over_jdbc" not in catalog
    assert all((fn.__doc__ or "").strip() for fn in catalog.values())
