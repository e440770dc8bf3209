"""Analytics beyond the dashboard: service levels, teams, territories, firms and predictions."""
