"""Complete jobs: each function reads the monitoring tables of one data
folder, composes the operators and returns one lazy DataFrame.

band_reports   one-minute latency band reports (average and percentiles)
scorecards     the daily scorecard and its variants
rollups        metric points, deduplicated and enriched requests
health         data-quality and traffic views over the request log
exported       reports and checks over exported metric points
responses      parsing raw metrics-service responses
tables         day-at-a-time maintained tables
run            run the three reports and write them
anomaly        unusual one-minute latencies per endpoint and time of day
"""
