"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement sits in a ``.sql`` file beside the job that computes it and
runs over the raw dumps registered as views under their table names. Tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

# Query name -> (package, file) of its reference SQL.
SQL_FILES = {
    "settle_transactions_compat": ("satflow.plans", "settled_transactions_compat.sql"),
    "dominant_input": ("satflow.plans", "dominant_input.sql"),
    "change_outputs": ("satflow.plans", "change_outputs.sql"),
    "recipient_addresses": ("satflow.plans", "recipient_addresses.sql"),
    "net_amount": ("satflow.plans", "net_amount.sql"),
    "net_amount_compat": ("satflow.plans", "net_amount_compat.sql"),
    "daily_price": ("satflow.plans", "daily_price.sql"),
    "daily_price_compat": ("satflow.plans", "daily_price_compat.sql"),
    "unsettled_transactions": ("satflow.plans", "unsettled_transactions.sql"),
    "daily_volume": ("satflow.plans", "daily_volume.sql"),
    "change_rate_by_year": ("satflow.plans", "change_rate_by_year.sql"),
    "address_activity_by_year": ("satflow.plans", "address_activity_by_year.sql"),
    "tagged_inflows_by_year": ("satflow.plans", "tagged_inflows_by_year.sql"),
    "ingest_address_tags": ("satflow.plans", "address_tags_normalised.sql"),
    "cluster_addresses": ("satflow.plans", "address_users.sql"),
    "trace_tagged_coins": ("satflow.plans", "tagged_coin_traces.sql"),
    "coin_vintages_by_year": ("satflow.plans", "coin_vintages.sql"),
    "wealth_concentration_by_year": ("satflow.plans", "wealth_concentration.sql"),
    "category_payments_by_year": ("satflow.plans", "category_payments.sql"),
    "denormalize_inputs_by_year": ("satflow.plans", "denormalized_inputs.sql"),
}


def sql(name: str) -> str:
    pkg, file = SQL_FILES[name]
    return resources.files(pkg).joinpath(file).read_text()


def all_sql() -> dict[str, str]:
    out = {}
    for name, (pkg, file) in SQL_FILES.items():
        path = resources.files(pkg).joinpath(file)
        if path.is_file():
            out[name] = path.read_text()
    return out
