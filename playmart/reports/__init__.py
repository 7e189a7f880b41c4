"""Charts and audience reports for analysts and dashboards."""
