"""Reading extracts and workbooks; versioned named tables; CSV and report sinks."""
