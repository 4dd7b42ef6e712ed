"""Models trained on candles, trades and watchlists."""
