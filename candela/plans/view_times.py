"""Fixed times for reproducible views.

A dashboard normally looks back from the current time; jobs that must give
the same answer on every run take an explicit ``now`` instead. These are the
defaults of the registered views: the end of the sample trading window.
"""

VIEW_NOW = "2026-04-01T12:00:00Z"  # end of the sample 48-hour window
AS_OF = "2026-03-31T12:00:00Z"  # a past state of the table, mid-window
CURRENT_HOUR_ID = "2026040118"  # open hour at VIEW_NOW on the UTC+7 clock
