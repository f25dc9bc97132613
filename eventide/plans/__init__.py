"""End-to-end jobs. Each job reads its table(s) from a data folder and returns a DataFrame;
``sources``/``operators`` hold the parts so the same logic runs on other inputs and on streams."""
