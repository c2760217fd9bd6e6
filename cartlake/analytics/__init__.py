"""Analytics on the Silver layer: user journeys, retention, sketches and data quality."""
