"""Dashboard queries over rollup views: rankings, time series, estimates and repository lineage."""
