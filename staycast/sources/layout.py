"""Directory layout for a site's outputs, grouped by access level so that sharing only requires copying one directory.

``<slug>_private``  row-level data, which never leaves the site.
``<slug>_upload``   aggregates with small-cell suppression, sent to the coordinator.
``<slug>_models``   the vocabulary and fitted models, shared with other sites.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from staycast.sources.files import escape_partition_value


def slugify(site: str | None) -> str:
    """Convert a site name to a directory prefix. Raise ValueError if the slug would be empty."""
    words = re.findall("[a-z0-9]+", (site or "").lower())
    if not words:
        raise ValueError(
            f"the site name {site!r} has no letter or digit to name its folders by"
        )
    return "_".join(words)


@dataclass(frozen=True)
class Workspace:
    """Paths to a site's private, upload and models directories under ``root``.

    ``events_from`` and ``cohorts_from`` point to external Parquet tables that are read instead of the site's own
    event store and cohorts. Both are treated as read-only.
    """

    root: str
    site: str
    events_from: str | None = None
    cohorts_from: str | None = None

    def __post_init__(self):
        slugify(self.site)

    def _folder(self, suffix: str) -> str:
        return f"{str(self.root).rstrip('/')}/{slugify(self.site)}_{suffix}"

    @property
    def private(self) -> str:
        return self._folder("private")

    @property
    def upload(self) -> str:
        return self._folder("upload")

    @property
    def models(self) -> str:
        return self._folder("models")

    @property
    def vocabulary(self) -> str:
        return f"{self.models}/vocabulary.json"

    @property
    def split_aurocs(self) -> str:
        return f"{self.private}/split_aurocs.json"

    @property
    def trials(self) -> str:
        return f"{self.private}/trials"

    def table_one(self, task: str) -> str:
        return f"{self.upload}/{escape_partition_value(task)}/table_one.json"

    def code_registry(self, task: str) -> str:
        return f"{self.upload}/{escape_partition_value(task)}/code_registry.parquet"

    def report(self, task: str, section: str) -> str:
        return f"{self.upload}/{escape_partition_value(task)}/report/{section}.json"


def uploaded_reports_glob(root: str, section: str) -> str:
    """Return a glob matching one report section for all sites and tasks under ``root``."""
    return f"{str(root).rstrip('/')}/*_upload/*/report/{section}.json"


def uploaded_descriptions_glob(root: str) -> str:
    """Return a glob matching the Table 1 summaries of all sites and tasks under ``root``."""
    return f"{str(root).rstrip('/')}/*_upload/*/table_one.json"


def uploaded_registries_glob(root: str) -> str:
    """Return a glob matching the code registries of all sites and tasks under ``root``."""
    return f"{str(root).rstrip('/')}/*_upload/*/code_registry.parquet"


def build_site_workspaces(root: str, sites: Iterable[str]) -> dict[str, Workspace]:
    """Build a workspace per site. Raise on a slug collision, since the sites would overwrite each other's files."""
    site_by_slug: dict[str, str] = {}
    for site in sites:
        registered_site = site_by_slug.setdefault(slugify(site), site)
        if registered_site != site:
            raise ValueError(
                f"the sites {registered_site!r} and {site!r} share the folder prefix '{slugify(site)}'"
            )
    return {site: Workspace(root, site) for site in site_by_slug.values()}
