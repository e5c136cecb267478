"""Business insights: column scores, significance, KPIs, takeaways and narratives."""
