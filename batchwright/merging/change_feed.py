"""A fact table's change feed: one numbered folder of row images per commit that changed it.

Every job modifies the fact table through row images and publishes both atomically, so the change
feed is complete and never contains a change that was not applied to the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchwright.operators.images import IS_RETRACTION
from batchwright.plans.feed import Feed
from batchwright.sources.segments import SegmentedTable
from batchwright.sources.tables import get_partition_value
from batchwright.sources.warehouse import Transaction, Warehouse


class ChangeFeedExpired(Exception):
    """Raised when some of the requested commits are no longer retained."""


def get_last_commit(warehouse: Warehouse, feed: Feed) -> int:
    """Return the fact table's latest commit number. Commits are numbered from 1 without gaps."""
    return max(_list_commits(warehouse, feed), default=0)


def read_images(
    warehouse: Warehouse, feed: Feed, after: int = 0, until: int | None = None
) -> DataFrame:
    """Read the row images for commits in ``(after, until]`` without listing any other folder."""
    commits = _list_commits(warehouse, feed)
    requested = range(
        after + 1, (max(commits, default=0) if until is None else until) + 1
    )
    if missing := [commit_no for commit_no in requested if commit_no not in commits]:
        raise ChangeFeedExpired(
            f"{feed.images.name} lacks the commits {missing[0]} to {missing[-1]}"
        )
    return warehouse.scan(feed.images, [commits[commit_no] for commit_no in requested])


def write_images(warehouse: Warehouse, feed: Feed, images: DataFrame) -> list[str]:
    """Write the next commit's row images without publishing them. Empty input yields no folder."""
    numbered = images.selectExpr(
        "*", f"{get_last_commit(warehouse, feed) + 1}L AS commit_no"
    )
    return warehouse.write(feed.images, numbered)


def apply_images(
    transaction: Transaction,
    feed: Feed,
    fact: SegmentedTable,
    image_folders: Sequence[str],
    candidate_folders: Sequence[str] | None = None,
) -> None:
    """Stage ``image_folders`` and the resulting fact table changes in a transaction."""
    transaction.point(
        feed.images, [*transaction.folders_of(feed.images), *image_folders]
    )
    if image_folders:
        images = transaction.warehouse.scan(feed.images, image_folders)
        fact.change(
            transaction,
            images.filter(IS_RETRACTION),
            images.filter("is_final"),
            candidate_folders,
        )


def expire_images(warehouse: Warehouse, feed: Feed, until: int) -> None:
    """Expire row images up to and including commit ``until``, leaving their folders unreferenced.

    The latest commit is always retained because the next commit number is derived from it.
    """
    commits = _list_commits(warehouse, feed)
    retained = [
        folder
        for commit_no, folder in commits.items()
        if commit_no > until or commit_no == max(commits)
    ]
    warehouse.transaction().point(feed.images, retained).commit()


def _list_commits(warehouse: Warehouse, feed: Feed) -> dict[int, str]:
    return {
        int(get_partition_value(feed.images, f)): f
        for f in warehouse.folders_of(feed.images)
    }
