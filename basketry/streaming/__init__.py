"""Jobs that keep derived shop tables current as new rows stream in."""
