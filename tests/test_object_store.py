"""Object store settings: option names, per-bucket scoping and key hygiene."""

from cabmeter.sources.object_store import StoreConfig, session_settings, store_uri


def test_options_and_scoping(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("TEST_STORE_KEY", "made-up-access")
    monkeypatch.setenv("TEST_STORE_SECRET", "made-up-secret")
    src = StoreConfig("http://store.example:9000", "TEST_STORE_KEY", "TEST_STORE_SECRET", bucket="raw")
    out = StoreConfig("https://other.example", "TEST_STORE_KEY", "TEST_STORE_SECRET", bucket="results")
    opts = session_settings(src, out)
    assert opts["spark.hadoop.fs.s3a.bucket.raw.endpoint"] == "http://store.example:9000"
    assert opts["spark.hadoop.fs.s3a.bucket.results.endpoint"] == "https://other.example"
    assert opts["spark.hadoop.fs.s3a.bucket.raw.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.bucket.raw.connection.ssl.enabled"] == "true"
    assert opts["spark.hadoop.fs.s3a.bucket.raw.access.key"] == "made-up-access"
    assert "made-up" not in repr(src)
    assert store_uri("raw", "trips/", "/2023") == "s3a://raw/trips/2023"


def test_global_options_without_bucket(monkeypatch):
    monkeypatch.delenv("NO_SUCH_KEY", raising=False)
    opts = StoreConfig("http://s", "NO_SUCH_KEY", "NO_SUCH_KEY", tls=False).hadoop_options()
    assert opts["fs.s3a.connection.ssl.enabled"] == "false"
    assert "fs.s3a.access.key" not in opts
