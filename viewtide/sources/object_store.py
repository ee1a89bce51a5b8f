"""Access to a bucket in an S3-compatible object store."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Bucket:
    """Connection settings for a bucket. Requires the ``hadoop-aws`` Spark package.

    If no keys are given, the connector uses its default credential chain (e.g. an instance role). Self-hosted
    stores usually need ``path_style``.
    """

    name: str
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def settings(self) -> dict[str, str]:
        """Return the S3A settings, scoped to this bucket so that other buckets are unaffected."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
        }
        return {
            f"fs.s3a.bucket.{self.name}.{key}": value
            for key, value in options.items()
            if value is not None
        }

    def connect(self, spark: SparkSession) -> str:
        """Configure the session to access the bucket and return the bucket's root URI."""
        for key, value in self.settings().items():
            spark.conf.set(key, value)
        return f"s3a://{self.name}"
