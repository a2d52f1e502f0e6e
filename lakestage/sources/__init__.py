"""Where tables come from: files under a path template, JDBC databases and lake zones."""

from lakestage.sources.files import FileSource, table_path
from lakestage.sources.jdbc import JdbcSource
from lakestage.sources.lake import LakeZone, view_name

__all__ = ["FileSource", "JdbcSource", "LakeZone", "table_path", "view_name"]
