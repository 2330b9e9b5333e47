"""Column expressions: text cleaning, stemming, labels, splits and small numeric helpers."""
