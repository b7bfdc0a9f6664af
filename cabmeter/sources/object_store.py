"""Settings for reading and writing an S3-compatible object store through S3A.

Trip feeds and results live on an object store reached through Hadoop's S3A
connector (the ``hadoop-aws`` package must be on the classpath). Input and output
buckets can have their own endpoint settings through S3A's per-bucket options.
Keys are taken from environment variables named by the caller and are never
logged; TLS stays on unless explicitly turned off.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field


@dataclass(frozen=True)
class StoreConfig:
    """How to reach one S3-compatible endpoint."""

    endpoint: str
    access_key_env: str = "AWS_ACCESS_KEY_ID"
    secret_key_env: str = "AWS_SECRET_ACCESS_KEY"
    path_style: bool = True
    tls: bool = True
    bucket: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def hadoop_options(self) -> dict[str, str]:
        """``fs.s3a.*`` options; scoped to ``bucket`` when one is given."""
        prefix = f"fs.s3a.bucket.{self.bucket}." if self.bucket else "fs.s3a."
        opts = {
            "endpoint": self.endpoint,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(self.tls).lower(),
        }
        access = os.environ.get(self.access_key_env)
        secret = os.environ.get(self.secret_key_env)
        if access is not None:
            opts["access.key"] = access
        if secret is not None:
            opts["secret.key"] = secret
        opts.update(self.extra)
        return {prefix + k: v for k, v in opts.items()}

    def __repr__(self) -> str:  # keys never appear in logs
        return (f"StoreConfig(endpoint={self.endpoint!r}, bucket={self.bucket!r}, "
                f"path_style={self.path_style}, tls={self.tls})")


def session_settings(*stores: StoreConfig) -> dict[str, str]:
    """Settings to pass to ``SparkSession.builder.config`` (as ``spark.hadoop.*``)."""
    out: dict[str, str] = {}
    for store in stores:
        out.update({f"spark.hadoop.{k}": v for k, v in store.hadoop_options().items()})
    return out


def apply_to_session(spark, *stores: StoreConfig) -> None:
    """Set the options on a running session's Hadoop configuration."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for store in stores:
        for k, v in store.hadoop_options().items():
            conf.set(k, v)


def store_uri(bucket: str, *parts: str) -> str:
    """``s3a://bucket/part/part``."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"s3a://{bucket}/{tail}" if tail else f"s3a://{bucket}"
