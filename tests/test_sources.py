"""Source helpers that need no external system."""

import pytest

from timberline.sources.jdbc import (
    RangeSplit,
    credentials_from_env,
    credentials_from_file,
    hash_predicates,
    jdbc_options,
)


def test_jdbc_options_take_credentials_at_call_time(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("ERP_USER", "reader")
    monkeypatch.setenv("ERP_PASSWORD", "not-a-real-secret")
    opts = jdbc_options(
        "jdbc:postgresql://erp/prices", "public.price_list", credentials_from_env("ERP_USER", "ERP_PASSWORD"),
        split=RangeSplit("price_id", 0, 1000, 8),
    )
    assert opts["user"] == "reader" and opts["numPartitions"] == "8"
    assert opts["partitionColumn"] == "price_id" and opts["pushDownPredicate"] == "true"


def test_missing_secret_fails_clearly(monkeypatch):
    monkeypatch.delenv("ERP_USER", raising=False)
    with pytest.raises(RuntimeError, match="not available"):
        jdbc_options("jdbc:x", "t", credentials_from_env("ERP_USER", "ERP_PASSWORD"))


def test_hash_predicates_cover_every_row_once():
    preds = hash_predicates("sku", 4)
    assert len(preds) == 4
    assert "IS NULL" in preds[0] and all("IS NULL" not in p for p in preds[1:])


def test_credentials_from_a_mounted_file(tmp_path):
    secret = tmp_path / "erp"
    # Made-up credentials for the test.
    secret.write_text("reader\nnot-a-real-secret\n")
    opts = jdbc_options("jdbc:x", "t", credentials_from_file(str(secret)))
    assert (opts["user"], opts["password"]) == ("reader", "not-a-real-secret")
