"""Landing-zone naming rules.

A drop is an object ``s3://<bucket>/raw/feed=NNNN/dt=YYYY-MM-DD/orders_YYYYMMDD.csv``.
Its folder is the key without the file name, and the folder date is the
``dt=`` value when it names a real day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_BUCKET = "retail-landing"
# Drops delivered by store feeds into the landing bucket.
DROP_KEY = r"^raw/feed=\d{4}/dt=\d{4}-\d{2}-\d{2}/orders_\d{8}\.csv\z"
# Feed of the drops that the daily slicer cuts from the master extract.
MASTER_FEED = "9999"
DT_SEGMENT = r"^dt=\d{4}-\d{2}-\d{2}\z"


@dataclass(frozen=True)
class LandingZone:
    """Where drops land (a URI prefix ending in '/') and how their keys look."""

    root: str = f"s3://{LANDING_BUCKET}/"
    key_pattern: str = DROP_KEY

    @property
    def bucket(self) -> str:
        return self.root.split("://", 1)[-1].split("/", 1)[0]


LANDING = LandingZone()


def key_of(path: Column, zone: LandingZone = LANDING) -> Column:
    """Object key of a path under the zone's root, NULL for paths elsewhere."""
    return F.when(path.startswith(zone.root), F.substring(path, len(zone.root) + 1, 1 << 30))


def is_drop_key(key: Column, zone: LandingZone = LANDING) -> Column:
    """Key follows the drop naming rule (case counts). NULL keys are not drops."""
    return F.coalesce(key.rlike(zone.key_pattern), F.lit(False))


def folder_of(key: Column) -> Column:
    """Key without its file name."""
    return F.regexp_replace(key, r"/[^/]*\z", "")


def file_name_of(key: Column) -> Column:
    return F.regexp_extract(key, r"([^/]*)\z", 1)


def folder_date(folder: Column) -> Column:
    """Real date of a folder ending in ``dt=YYYY-MM-DD``, else NULL."""
    text = F.regexp_extract(folder, r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})\z", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def feed_of(key: Column) -> Column:
    """The four feed digits of a drop key, as text."""
    return F.regexp_extract(key, r"(?:^|/)feed=(\d{4})/", 1)


def drop_key_for(d: Column, feed: str = MASTER_FEED) -> Column:
    """Key of the drop that ``feed`` delivers for run date ``d``."""
    return F.format_string(
        f"raw/feed={feed}/dt=%s/orders_%s.csv", F.date_format(d, "yyyy-MM-dd"), F.date_format(d, "yyyyMMdd")
    )
