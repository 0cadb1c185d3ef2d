"""DataFrame -> DataFrame operators: cleaning, validation, marts, rankings, series, reports and checks."""
