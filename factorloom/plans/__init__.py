"""Pipeline stages composed from operators. Each is a DataFrame-to-DataFrame transformation."""
