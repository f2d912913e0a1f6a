"""Campaign analytics: the weekly report, revenue summaries, loyalty, funnels and audiences."""
