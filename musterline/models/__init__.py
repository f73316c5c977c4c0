"""Models trained on the feed: churn, forecasts, habits, missing logouts, outfit recommendations."""
