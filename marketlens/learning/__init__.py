"""Models of marketplace behaviour: review risk, delivery time, buyer segments and revenue."""
