"""Marketing spend and revenue models for ad platforms, email, influencers and web sessions."""
