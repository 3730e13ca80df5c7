"""The emissions model: bronze, silver and gold jobs and their reports."""
