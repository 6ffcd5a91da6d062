"""Sales analytics. Most functions take the sales report and treat each row as one order."""
