"""DataFrame-to-DataFrame operators: settlement, pricing, clustering,
reports, the user graph and its communities."""
