"""Expose the results of the monitoring streams as named views."""

from macroloom.plans.views import publish_view
from macroloom.sources.store import Store
from macroloom.streaming.activity import activity_spells
from macroloom.streaming.feed_monitors import (
    load_counts,
    read_month_ends,
    read_revisions,
)
from macroloom.streaming.pairing import read_response_pairs


def publish_monitor_views(store: Store) -> None:
    """Publish each monitor's current results as a view, which is empty if the monitor never ran."""
    publish_view(read_month_ends(store), "month_ends")
    publish_view(read_revisions(store), "revisions")
    publish_view(load_counts(store), "load_counts")
    publish_view(read_response_pairs(store), "response_pairs")
    publish_view(activity_spells(store), "activity_spells")
