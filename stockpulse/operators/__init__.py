"""DataFrame operators: cleaning, demand, features, forecasts, segments, reports, periods."""
