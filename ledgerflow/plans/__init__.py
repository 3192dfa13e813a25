"""End-to-end jobs: points rules, ledger posting and reversal, rule campaigns,
click statistics, citation analysis, catalogue refresh, listings, web
extraction, metering and spec conformance."""
