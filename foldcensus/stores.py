"""PyArrow file system connections, configured from Spark's Hadoop configuration."""

import re
from collections.abc import Mapping

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

DEFAULT_STORE_SETTING = "fs.defaultFS"

# Maps S3A settings (without the "fs.s3a." prefix) to the equivalent PyArrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}
_S3_SWITCHES = ("path.style.access", "connection.ssl.enabled")
_RELEVANT_SETTINGS = (
    rf"^{re.escape(DEFAULT_STORE_SETTING)}$"
    rf"|^fs\.s3a\.(bucket\..+\.)?({'|'.join(map(re.escape, [*_S3_OPTIONS, *_S3_SWITCHES]))})$"
)


def get_s3_options(settings: Mapping[str, str], bucket: str) -> dict[str, str | bool]:
    """Return PyArrow options for a bucket. As in Hadoop, per-bucket settings take precedence."""

    def get_setting(name: str) -> str:
        global_value = settings.get(f"fs.s3a.{name}", "")
        return settings.get(f"fs.s3a.bucket.{bucket}.{name}", global_value).strip()

    path_style, ssl_enabled = (get_setting(name).lower() for name in _S3_SWITCHES)
    return {
        **{
            option: get_setting(name)
            for name, option in _S3_OPTIONS.items()
            if get_setting(name)
        },
        "scheme": "http" if ssl_enabled == "false" else "https",
        "force_virtual_addressing": bool(get_setting("endpoint"))
        and path_style != "true",
    }


class StorageResolver:
    """Resolves and caches file systems, by default using the active session's Hadoop settings.

    Pickling snapshots the settings so that they are available in executor tasks.
    """

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._fixed_settings = settings
        self._connections: dict[tuple, tuple[FileSystem, str]] = {}

    def __reduce__(self) -> tuple:
        return StorageResolver, (self.settings(),)

    def settings(self) -> Mapping[str, str]:
        """Return the storage-related Hadoop settings."""
        if self._fixed_settings is not None:
            return self._fixed_settings
        try:
            hadoop_conf = (
                SparkSession.active()._jsparkSession.sessionState().newHadoopConf()
            )
        except PySparkRuntimeError:
            return {}
        matches = hadoop_conf.getValByRegex(_RELEVANT_SETTINGS)
        return {name: matches[name] for name in matches.keySet().toArray()}

    def connect(self, scheme: str, authority: str) -> tuple[FileSystem, str]:
        """Return the file system and root path for ``scheme://authority``."""
        options = (
            get_s3_options(self.settings(), authority)
            if scheme in ("s3", "s3a")
            else {}
        )
        cache_key = (scheme, authority, *options.items())
        if cache_key not in self._connections:
            self._connections[cache_key] = (
                (S3FileSystem(**options), authority)
                if options
                else FileSystem.from_uri(f"{scheme}://{authority}/")
            )
        return self._connections[cache_key]
