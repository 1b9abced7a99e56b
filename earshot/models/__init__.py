"""Models trained on the play log. Data and parameters that scale with listeners or songs stay in DataFrames."""
