"""DataFrame-to-DataFrame transformations.

Data volume scales with the number of panels, series, users and servers, not with history length.
A single series, or one panel's wide monthly rows, is therefore bounded by the calendar and fits in
a window partition or an array. A whole panel, a user or a feed key is unbounded, and is always
pre-aggregated, salted or bucketed.
"""
