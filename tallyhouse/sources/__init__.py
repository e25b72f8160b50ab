"""Reading feeds (CSV files, remote databases) and staging them into the warehouse."""
