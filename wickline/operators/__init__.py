"""DataFrame-to-DataFrame transformations of trades, candles and user activity."""
