"""Statistical models for daily return on ad spend (ROAS), campaigns and customers."""
