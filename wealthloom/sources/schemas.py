"""Declared schemas of the source tables.

Schemas are never inferred, because ids such as ``00535`` or ``578e3`` must remain strings.
"""

SCHEMAS = {
    # Master data. A portfolio can have multiple rows with conflicting values.
    "portfolios": (
        "portfolio_id string, external_id string, account_id string, bank_account string, "
        "state string, strategy string, risk_level int, business_line string, "
        "created_dt date, current_nav decimal(18,2)"
    ),
    # One row per client, with their self-reported wealth.
    "accounts": "account_id string, potential_assets decimal(18,2)",
    # Transaction ledger. Amounts are signed; rows with the same transaction_id are duplicates.
    "transactions": (
        "transaction_id bigint, portfolio_id string, bank_account string, transaction_dt date, "
        "transaction_type string, amount decimal(18,2), business_line string, memo string, "
        "loaded_at timestamp_ntz"
    ),
    # Daily time series. Rows with the same portfolio_id and dt are duplicates.
    "cumulative_returns": "portfolio_id string, dt date, twr double, loaded_at timestamp_ntz",
    "daily_returns": "portfolio_id string, dt date, daily_return double, loaded_at timestamp_ntz",
    "navs": "portfolio_id string, dt date, nav decimal(18,2), loaded_at timestamp_ntz",
    "benchmark_returns": "risk_level int, dt date, daily_return double",
    # Cohort membership: ids from one file per cohort and day, and raw lines from wide files.
    "daily_rosters": "file_name string, external_id string",
    "fixed_roster_lines": "file_name string, line_no bigint, line_text string",
    # Holdings reports: previously ingested records, and raw files in the landing folder.
    "allocation_records": "portfolio_id string, snapshot_dt date, payload string",
    "allocation_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    # Manually maintained lists of labeled portfolios.
    "id_labels": "label string, list_name string, external_id string, portfolio_id string",
}
