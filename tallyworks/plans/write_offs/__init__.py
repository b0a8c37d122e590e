"""Write-off analysis: loan attribution, concentration and the probability of future write-offs."""
