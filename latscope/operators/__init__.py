"""DataFrame -> DataFrame operators.

requests   scope requests to a zone and time range, deduplicate
quantiles  exact percentiles that split hot groups, approximate percentiles
rollup     requests to one-minute and local-day metric points
bands      band counts, pivoted and side by side
scorecard  the daily scorecard from endpoint-day points
series     the ordered, limited list of series a report may use
points     exported metric points: typing, banding and wide joins
"""
