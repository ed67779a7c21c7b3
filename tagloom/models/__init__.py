"""Models trained on the ad log: click rates, prices, interests and missing tags."""
