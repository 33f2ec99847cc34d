"""Data quality audits for data that the conversion rules would mask, drop or misinterpret."""
