"""Jobs that apply requests entered at terminals, with the same result as sequential processing."""
